SELECT * FROM recent
