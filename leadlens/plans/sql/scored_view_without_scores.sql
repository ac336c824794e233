-- Every lead row marked unscored.
SELECT *, CAST(0.0 AS DOUBLE) AS lead_score, CAST(0 AS INTEGER) AS predicted_conversion, 'Unscored' AS lead_category FROM leads
