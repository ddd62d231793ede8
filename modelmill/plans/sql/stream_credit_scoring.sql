-- The repaired accounts take the place of the table in the scoring statement.
WITH repaired AS (
    SELECT * REPLACE (
        if(education NOT IN (1, 2, 3, 4), 4, education) AS education,
        if(marriage NOT IN (1, 2, 3), 3, marriage) AS marriage
    )
    FROM credit_accounts
)
SELECT *
FROM (WITH credit_accounts AS (SELECT * FROM repaired) SELECT * FROM {{credit_score}})
WHERE probability IS NOT NULL
