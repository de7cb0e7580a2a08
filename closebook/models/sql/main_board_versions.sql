SELECT * FROM ({{board_versions}}) WHERE board = 'TQBR'
