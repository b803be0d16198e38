[count(*), count(*) - count(COLUMNS(*)), count(DISTINCT COLUMNS(*))]
