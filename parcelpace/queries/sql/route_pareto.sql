-- uses: late_curves
SELECT member AS shipping_route, * EXCLUDE (curve, member) FROM late_curves WHERE curve = 'route'
