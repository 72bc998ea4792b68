-- Every visit message once, whenever it arrived.
SELECT DISTINCT * EXCLUDE (arrived_at) FROM visits
