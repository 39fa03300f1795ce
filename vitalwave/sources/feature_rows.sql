-- Samples from 2010 on: the input of every feature.
-- depends: all_rows
SELECT * FROM all_rows WHERE measurement_timestamp >= TIMESTAMP '2010-01-01 00:00:00'
