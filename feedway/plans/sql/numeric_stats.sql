-- Per numeric replica column: count, mean, sample std, min, interpolated quartiles, max.
SELECT 'QUANTITY' AS COLUMN_NAME, count(QUANTITY) AS N, avg(CAST(QUANTITY AS DOUBLE)) AS MEAN,
       CASE WHEN count(QUANTITY) >= 2 THEN stddev_samp(CAST(QUANTITY AS DOUBLE)) END AS STD, CAST(min(QUANTITY) AS DOUBLE) AS MIN,
       quantile_cont(CAST(QUANTITY AS DOUBLE), 0.25) AS Q25, quantile_cont(CAST(QUANTITY AS DOUBLE), 0.5) AS Q50,
       quantile_cont(CAST(QUANTITY AS DOUBLE), 0.75) AS Q75, CAST(max(QUANTITY) AS DOUBLE) AS MAX FROM replica_rows
UNION ALL
SELECT 'NET_VALUE' AS COLUMN_NAME, count(NET_VALUE) AS N, avg(CAST(NET_VALUE AS DOUBLE)) AS MEAN,
       CASE WHEN count(NET_VALUE) >= 2 THEN stddev_samp(CAST(NET_VALUE AS DOUBLE)) END AS STD, CAST(min(NET_VALUE) AS DOUBLE) AS MIN,
       quantile_cont(CAST(NET_VALUE AS DOUBLE), 0.25) AS Q25, quantile_cont(CAST(NET_VALUE AS DOUBLE), 0.5) AS Q50,
       quantile_cont(CAST(NET_VALUE AS DOUBLE), 0.75) AS Q75, CAST(max(NET_VALUE) AS DOUBLE) AS MAX FROM replica_rows
UNION ALL
SELECT 'PRIORITY' AS COLUMN_NAME, count(PRIORITY) AS N, avg(CAST(PRIORITY AS DOUBLE)) AS MEAN,
       CASE WHEN count(PRIORITY) >= 2 THEN stddev_samp(CAST(PRIORITY AS DOUBLE)) END AS STD, CAST(min(PRIORITY) AS DOUBLE) AS MIN,
       quantile_cont(CAST(PRIORITY AS DOUBLE), 0.25) AS Q25, quantile_cont(CAST(PRIORITY AS DOUBLE), 0.5) AS Q50,
       quantile_cont(CAST(PRIORITY AS DOUBLE), 0.75) AS Q75, CAST(max(PRIORITY) AS DOUBLE) AS MAX FROM replica_rows
UNION ALL
SELECT 'ODQ_ENTITYCNTR' AS COLUMN_NAME, count(ODQ_ENTITYCNTR) AS N, avg(CAST(ODQ_ENTITYCNTR AS DOUBLE)) AS MEAN,
       CASE WHEN count(ODQ_ENTITYCNTR) >= 2 THEN stddev_samp(CAST(ODQ_ENTITYCNTR AS DOUBLE)) END AS STD, CAST(min(ODQ_ENTITYCNTR) AS DOUBLE) AS MIN,
       quantile_cont(CAST(ODQ_ENTITYCNTR AS DOUBLE), 0.25) AS Q25, quantile_cont(CAST(ODQ_ENTITYCNTR AS DOUBLE), 0.5) AS Q50,
       quantile_cont(CAST(ODQ_ENTITYCNTR AS DOUBLE), 0.75) AS Q75, CAST(max(ODQ_ENTITYCNTR) AS DOUBLE) AS MAX FROM replica_rows
UNION ALL
SELECT 'AUDIT_ID' AS COLUMN_NAME, count(AUDIT_ID) AS N, avg(CAST(AUDIT_ID AS DOUBLE)) AS MEAN,
       CASE WHEN count(AUDIT_ID) >= 2 THEN stddev_samp(CAST(AUDIT_ID AS DOUBLE)) END AS STD, CAST(min(AUDIT_ID) AS DOUBLE) AS MIN,
       quantile_cont(CAST(AUDIT_ID AS DOUBLE), 0.25) AS Q25, quantile_cont(CAST(AUDIT_ID AS DOUBLE), 0.5) AS Q50,
       quantile_cont(CAST(AUDIT_ID AS DOUBLE), 0.75) AS Q75, CAST(max(AUDIT_ID) AS DOUBLE) AS MAX FROM replica_rows
