WITH complete AS (SELECT * FROM {{credit_first_rows}} WHERE COLUMNS(*) IS NOT NULL)
SELECT * REPLACE (
    if(sex IN (1, 2), sex, (SELECT trunc(sex) FROM complete GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1)) AS sex,
    if(education IN (1, 2, 3, 4), education, 4) AS education,
    if(marriage IN (1, 2, 3), marriage, 3) AS marriage
)
FROM complete
