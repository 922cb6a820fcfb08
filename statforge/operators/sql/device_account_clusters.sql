-- Connected components of accounts sharing signup or login devices, smallest account as id.
WITH RECURSIVE e AS (
    SELECT DISTINCT account_idx, device_key FROM (
        SELECT account_idx, device_key FROM signup_log UNION ALL SELECT account_idx, device_key FROM login_log)
    WHERE device_key IS NOT NULL AND device_key <> '' AND account_idx IS NOT NULL
), pairs AS (
    SELECT DISTINCT a.account_idx AS a, b.account_idx AS b FROM e a JOIN e b ON a.device_key = b.device_key
), reach(a, b) AS (
    SELECT a, b FROM pairs
    UNION
    SELECT reach.a, pairs.b FROM reach JOIN pairs ON reach.b = pairs.a
), comp AS (SELECT a AS account_idx, min(b) AS cluster_id FROM reach GROUP BY a),
sizes AS (SELECT cluster_id, count(*) AS cluster_size FROM comp GROUP BY 1)
SELECT comp.account_idx, comp.cluster_id, sizes.cluster_size FROM comp JOIN sizes USING (cluster_id) WHERE cluster_size >= 2
