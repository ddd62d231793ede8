WITH commonest AS (
    SELECT sex FROM credit_accounts WHERE sex IS NOT NULL GROUP BY sex ORDER BY count(*) DESC, sex LIMIT 1
),
repairs AS (
    SELECT account_id, [sex, education, marriage] AS given,
           [if(sex IN (1, 2), sex, (SELECT sex FROM commonest)),
            if(education IN (1, 2, 3, 4), education, 4),
            if(marriage IN (1, 2, 3), marriage, 3)] AS codes
    FROM credit_accounts
)
SELECT account_id, codes[1] AS sex, codes[2] AS education, codes[3] AS marriage,
       given IS DISTINCT FROM codes AS repaired
FROM repairs
