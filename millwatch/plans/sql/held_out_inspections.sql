SELECT inspection_id, verdict FROM inspections WHERE verdict IS NULL OR inspection_id % 4 = 0
