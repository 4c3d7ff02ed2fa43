-- Catalogue ranked by months available (most first), then station.
WITH cat AS ({station_catalog})
SELECT CAST(row_number() OVER (ORDER BY months_available DESC, station COLLATE "C") AS INTEGER) AS rank, * FROM cat
