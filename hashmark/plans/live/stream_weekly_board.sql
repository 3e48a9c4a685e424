-- uses: weekly_board
SELECT * FROM weekly_board WHERE board_rank <= 150
