-- Once every file has arrived the stream holds exactly the batch zones.
-- depends: exercise_zones
SELECT * FROM exercise_zones
