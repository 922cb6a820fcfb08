-- Every stored row of the latest stored day.
SELECT * FROM game_stat WHERE created_date = (SELECT max(created_date) FROM game_stat)
