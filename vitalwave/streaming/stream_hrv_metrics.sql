-- Once every file has arrived the stream holds exactly the batch HRV.
-- depends: hrv_metrics
SELECT * FROM hrv_metrics
