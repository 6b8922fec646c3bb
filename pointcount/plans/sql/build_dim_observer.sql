-- Observer dimension with ids in name order.
SELECT * FROM dim_observer
