SELECT c.chart, c.day, d.entity_id, d.term, c.rank FROM charts_v c JOIN dictionary_v d ON c.title = d.term;
