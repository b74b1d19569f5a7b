-- Every row of each feed's newest snapshot day.
SELECT feed, express_no, position, description, change_time, create_time, ds
FROM trk_event t WHERE ds = (SELECT max(ds) FROM trk_event x WHERE x.feed = t.feed)
