SELECT entity_id, name FROM labels_v;
