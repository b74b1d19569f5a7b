-- Operations created on the newest order day, with cleaned label and defaults.
WITH b AS (SELECT strptime(max(ds), '%Y%m%d') AS d, max(ds) AS ds FROM ord_header)
SELECT DISTINCT ON (id) id AS opt_id, coalesce(item_id, '-99') AS ord_line_no, coalesce(create_by, '未知') AS crt_usr,
       coalesce(op_type, '未知') AS op_type_cd,
       coalesce(nullif(regexp_extract(op_type, '[一-龥]+'), ''), '未知') AS op_type_cn,
       coalesce(company_id, -99) AS cmpny_id, create_time AS crt_time, b.ds AS ds
FROM ord_op, b WHERE create_time >= b.d AND create_time < b.d + INTERVAL 1 DAY
