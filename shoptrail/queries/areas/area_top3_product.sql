SELECT * FROM area_leader
