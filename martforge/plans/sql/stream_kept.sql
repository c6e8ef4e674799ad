-- needs: stream_decoded
SELECT * FROM stream_decoded WHERE NOT failed
QUALIFY row_number() OVER (PARTITION BY "partition", batch, order_id ORDER BY "offset") = 1
