-- Current native lines paired with their drop-ship lines, unmatched lines of both sides kept.
WITH b AS (SELECT max(ds) AS d FROM ord_header),
cur AS (
  SELECT * FROM (SELECT l.*, row_number() OVER (PARTITION BY item_no
           ORDER BY ds DESC, CASE WHEN data_source = 'main' THEN 0 ELSE 1 END, update_time DESC NULLS LAST) AS rn
         FROM ord_line l, b WHERE l.ds <= b.d) WHERE rn = 1),
d AS (SELECT * FROM (SELECT x.*, row_number() OVER (PARTITION BY id ORDER BY ds DESC, update_time DESC) AS rn
                     FROM ds_line x, b WHERE x.ds <= b.d) WHERE rn = 1),
p AS (SELECT c.item_no, c.order_no AS native_order_no, d.id AS ds_line_id, d.order_id AS ds_order_id
      FROM cur c FULL OUTER JOIN d ON c.plugin_line_id = d.id)
SELECT md5(coalesce(item_no, '-99') || '|' || coalesce(CAST(ds_line_id AS VARCHAR), '-99')) AS rel_key, item_no, ds_line_id,
       native_order_no, ds_order_id, CASE WHEN item_no IS NOT NULL AND ds_line_id IS NOT NULL THEN 1 ELSE 0 END AS is_matched
FROM p
