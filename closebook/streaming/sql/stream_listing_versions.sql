SELECT * FROM ({{main_board_versions}})
