SELECT feed, day, term, pos FROM tokens_v;
