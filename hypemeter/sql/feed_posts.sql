SELECT source, feed, day, title, body, fetched_at FROM feed_posts_v;
