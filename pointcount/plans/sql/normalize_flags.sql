-- Three-valued flags and the never-null at-risk flag.
SELECT row_id, Flyover_Observed, PIF_Watchlist_Status, Regional_Stewardship_Status, Previously_Obs,
       Initial_Three_Min_Cnt, At_Risk
FROM clean_rows
