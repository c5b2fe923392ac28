-- Source rows strictly past the target's mark.
WITH mark AS (SELECT max(modified_at) AS m FROM dw_transactions)
SELECT s.* FROM src_transactions s, mark WHERE mark.m IS NULL OR s.LastModified > mark.m
