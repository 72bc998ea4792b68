-- A copy through staging files changes nothing.
SELECT * FROM exchange_log
