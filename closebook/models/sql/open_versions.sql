SELECT * FROM ({{main_board_versions}}) WHERE valid_to = TIMESTAMPTZ '9999-12-31 00:00:00+00'
