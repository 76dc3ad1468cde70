"""Site design efficiency: does the layout get visitors to the products, and do they then buy?"""
