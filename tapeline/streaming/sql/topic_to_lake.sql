SELECT * EXCLUDE (partition_no, offset_no, sent_at) FROM written_lake
