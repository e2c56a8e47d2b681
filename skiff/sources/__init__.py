"""Sources: stored tables, file trees, text files, archives and image folders."""
