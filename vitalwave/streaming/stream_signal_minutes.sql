-- Once every file has arrived the stream holds exactly the batch minutes.
-- depends: signal_minutes
SELECT * FROM signal_minutes
