-- Survey times as zero-padded HH:mm:ss text and the start hour.
SELECT row_id, Start_Time, End_Time, Start_Hour FROM clean_rows
