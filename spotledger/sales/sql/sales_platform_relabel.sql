-- The channel name that each sheet row's platform label leads to, and the rules it took.
SELECT row_id, ${stripped: text} AS channel_name, fired AS rules_fired FROM ${relabeled: plataforma}
