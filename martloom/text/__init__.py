"""Word and bigram counts over zip archives, concatenated corpora and individual documents."""
