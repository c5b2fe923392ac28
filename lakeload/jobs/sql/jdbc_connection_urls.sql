-- JDBC URL and support flag of every connection row.
WITH c AS (SELECT *, lower(trim(type)) AS d FROM connection_metadata)
SELECT connection_id, d AS dialect,
  CASE
    WHEN d = 'oracle' THEN 'jdbc:oracle:thin:@' || host || ':' || port || '/' || database
    WHEN d = 'sqlserver' THEN 'jdbc:sqlserver://' || host || ':' || port || ';databaseName=' || database
    WHEN d IN ('postgresql', 'mysql', 'mariadb', 'redshift', 'db2')
      THEN 'jdbc:' || d || '://' || host || ':' || port || '/' || database
    WHEN d = 'snowflake' THEN 'jdbc:snowflake://' || host || '/?db=' || database || '&schema=' || schema
    WHEN d = 'bigquery' THEN 'jdbc:bigquery://https://www.googleapis.com/bigquery/v2:443;ProjectId=' || database || ';'
    WHEN d = 'hana' THEN 'jdbc:sap://' || host || ':' || port
  END AS url,
  coalesce(d IN ('oracle', 'sqlserver', 'postgresql', 'mysql', 'mariadb', 'snowflake',
                 'bigquery', 'redshift', 'db2', 'hana'), false) AS supported
FROM c
