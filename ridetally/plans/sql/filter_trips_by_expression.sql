SELECT pulocationid, dolocationid, base_passenger_fare FROM valid
