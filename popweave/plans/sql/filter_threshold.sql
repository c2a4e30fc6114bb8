-- Records above 999999.
SELECT record_id, state, locality, population FROM locality_records WHERE population > 999999
