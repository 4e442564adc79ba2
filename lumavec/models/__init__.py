"""Models that embed texts and images in a shared vector space."""
