SELECT * EXCLUDE (suite) FROM check_verdicts WHERE suite = 'advisories'
