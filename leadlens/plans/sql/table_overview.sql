-- Name, position and type of every column of leads with the table's shape.
SELECT column_name, CAST(ordinal_position AS INTEGER) AS position,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'DOUBLE' THEN 'double' WHEN 'BIGINT' THEN 'bigint' ELSE lower(data_type) END AS data_type,
       (SELECT count(*) FROM leads) AS row_count,
       CAST((SELECT count(*) FROM information_schema.columns WHERE table_name = 'leads') AS INTEGER) AS column_count
FROM information_schema.columns WHERE table_name = 'leads'
