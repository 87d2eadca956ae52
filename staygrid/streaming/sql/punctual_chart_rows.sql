SELECT * FROM chartevents WHERE NOT coalesce(storetime > charttime + INTERVAL 2 HOUR, false)
