-- One row per account and column; a missing value is null.
SELECT account_id, feature, feature_no, if(isfinite(raw), raw + 0, NULL) AS value
FROM (SELECT account_id, COLUMNS(* EXCLUDE (account_id, branch_id, exported_at))::DOUBLE FROM credit_accounts)
UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (account_id))))
JOIN {{credit_column_names}} USING (feature)
