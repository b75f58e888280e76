"""DataFrame -> DataFrame transforms for posts, text, activity events, feed pages and health events."""
