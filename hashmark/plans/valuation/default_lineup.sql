-- Starters per team at each position.
SELECT * FROM (VALUES ('QB', 1), ('RB', 2), ('WR', 2), ('TE', 1)) AS lineup(position, starters)
