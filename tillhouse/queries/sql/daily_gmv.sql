SELECT * FROM gmv
