SELECT * FROM dim_pet
