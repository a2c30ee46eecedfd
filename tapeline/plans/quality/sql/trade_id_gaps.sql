SELECT * FROM id_gaps
