-- However the log is split into batches, the stream ends in the history of the whole log.
-- include: scd2_from_cdc
