-- Newest-snapshot events joined to their waybill's newest parcel.
WITH e AS (SELECT * FROM trk_event t WHERE ds = (SELECT max(ds) FROM trk_event x WHERE x.feed = t.feed)),
p AS (SELECT * FROM (SELECT p.*, row_number() OVER (PARTITION BY trk_no ORDER BY update_time DESC, create_time DESC, pkg_no DESC) AS rn
                     FROM parcel p WHERE trk_no IS NOT NULL) WHERE rn = 1)
SELECT e.express_no, p.exprs_nm, p.line_nm, p.rcv_cntry, p.pkg_status, e.position, e.description, e.change_time,
       e.create_time, e.ds, e.feed
FROM e JOIN p ON e.express_no = p.trk_no
