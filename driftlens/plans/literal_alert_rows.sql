-- One literal alert row per feature slot, the slot widened to double.
SELECT feature, CAST(slot AS DOUBLE) AS severity, 'literal' AS detail FROM feature_slots
