-- The seller of each sheet row once placeholders are replaced, and the rule that decided it.
SELECT row_id, ${stripped: text} AS executivo, last_rule AS rule_id FROM ${relabeled: executivo}
