-- Sex, sky class, distance band and rank, interval midpoint.
SELECT row_id, Sex, Sky_Clean, Distance_Clean, Distance_Rank, Interval_Mid_Min FROM clean_rows
