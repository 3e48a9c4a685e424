-- uses: projected_and_actual
SELECT *, round(actual_pts - projected_pts, 6) AS surprise FROM projected_and_actual
