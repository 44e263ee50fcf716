-- uses: canonical_alerts stored_outages
WITH RECURSIVE onsets AS (
    SELECT DISTINCT device_id, site, ts
    FROM canonical_alerts JOIN stored_outages USING (device_id)
    WHERE pattern = 'DROPOUT' AND ts = start_ts
), links AS (
    SELECT one.device_id, other.device_id AS partner
    FROM onsets AS one JOIN onsets AS other USING (site, ts)
    WHERE one.device_id <> other.device_id
    GROUP BY ALL
    HAVING count(DISTINCT ts) >= 2
), reach(device_id, member) AS (
    SELECT device_id, device_id FROM links
    UNION
    SELECT reach.device_id, partner FROM reach JOIN links ON links.device_id = member
), members AS (
    SELECT device_id, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY device_id
)
SELECT members.*, count(*) AS links FROM members JOIN links USING (device_id) GROUP BY ALL
