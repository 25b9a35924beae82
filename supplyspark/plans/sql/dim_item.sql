SELECT * FROM dim_item
