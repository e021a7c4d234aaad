SELECT day, term, n FROM merged_v;
