-- The first copy of every send.
SELECT min(rec_offset) AS rec_offset, rec_key, payload, rec_time FROM drinks_info GROUP BY ALL
