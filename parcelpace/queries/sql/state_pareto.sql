-- uses: late_curves
SELECT member AS seller_state, * EXCLUDE (curve, member) FROM late_curves WHERE curve = 'state'
