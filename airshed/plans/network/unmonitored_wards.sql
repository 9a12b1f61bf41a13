SELECT ward_id, zone_name, zone_no, 'Monitor installation recommended.' AS action
FROM wards ANTI JOIN ${ward_matches} USING (zone_name)
