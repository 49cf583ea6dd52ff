-- uses: staged_statuses
SELECT * EXCLUDE (status), status AS reason
FROM staged_statuses
WHERE status NOT IN ('clean', 'excluded')
