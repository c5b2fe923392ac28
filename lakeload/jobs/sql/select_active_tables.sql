-- Named, active tables of connection erp_db2.
SELECT DISTINCT table_id FROM table_metadata
WHERE connection_id = 'erp_db2' AND table_name IS NOT NULL AND active_flag IS DISTINCT FROM 'N'
