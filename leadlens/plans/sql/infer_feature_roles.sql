-- Role of each column of the engineered lead table, numbered within its role.
WITH cols AS (
  SELECT column_name, ordinal_position AS pos, data_type FROM information_schema.columns WHERE table_name = 'leads'
  UNION ALL
  SELECT * FROM (VALUES
    ('income_to_deal_ratio', 1001, 'DOUBLE'),
    ('touchpoints_per_day', 1002, 'DOUBLE'),
    ('credit_score_normalized', 1003, 'DOUBLE'),
    ('high_value_customer', 1004, 'INTEGER')
  ) d(column_name, pos, data_type)
), roles AS (
  SELECT column_name, pos,
         CASE WHEN column_name IN ('lead_id', 'sales_rep_id', 'converted') THEN 'excluded'
              WHEN data_type = 'VARCHAR' THEN 'categorical'
              WHEN data_type IN ('DOUBLE', 'BIGINT', 'INTEGER', 'FLOAT', 'SMALLINT', 'TINYINT') OR data_type LIKE 'DECIMAL%' THEN 'numeric'
              ELSE 'ignored' END AS role
  FROM cols
)
SELECT column_name, role, CAST(row_number() OVER (PARTITION BY role ORDER BY pos) AS INTEGER) AS ordinal FROM roles
