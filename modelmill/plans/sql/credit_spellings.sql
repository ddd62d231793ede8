-- The header names under which each credit column is accepted.
SELECT feature,
       if(feature_no < 23, ['X' || (feature_no + 1), upper(feature)],
          ['Y', 'DEFAULT_NEXT_MONTH', 'default payment next month']) AS accepted
FROM {{credit_column_names}}
