-- Tax type of each current native line's parcel from its newest customs record.
WITH b AS (SELECT max(ds) AS d FROM ord_header),
l AS (SELECT * FROM (SELECT item_no, package_no, row_number() OVER (PARTITION BY item_no ORDER BY ds DESC, CASE WHEN data_source = 'main' THEN 0 ELSE 1 END,
                            update_time DESC NULLS LAST) AS rn FROM ord_line, b WHERE ds <= b.d) WHERE rn = 1),
c AS (SELECT pkg_no, tax_type FROM (SELECT *, row_number() OVER (PARTITION BY pkg_no ORDER BY update_time DESC) AS rn FROM parcel_customs) WHERE rn = 1)
SELECT l.item_no, l.package_no AS pkg_no, coalesce(c.tax_type, -1) AS tax_type_cd,
       CASE WHEN c.tax_type IS NULL THEN NULL WHEN c.tax_type BETWEEN 0 AND 8
            THEN ['收件人缴税', '平台GST/VAT', '个人GST/VAT', '平台IOSS', '个人IOSS', '公司GST/VAT', '物流商GST/VAT', '物流商IOSS', '免税'][c.tax_type + 1]
            ELSE '未知' END AS tax_type_nm,
       CASE WHEN c.tax_type = 3 THEN 1 ELSE 0 END AS is_pltf_ioss
FROM l LEFT JOIN c ON c.pkg_no = l.package_no
