SELECT day, entity_id, term, mean_rank FROM title_mean_v;
