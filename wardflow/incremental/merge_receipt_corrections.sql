-- The receipts whose latest version is valid, in that version.
SELECT * EXCLUDE (is_valid, age)
FROM ranked_receipts
WHERE age = 1 AND is_valid = 1
